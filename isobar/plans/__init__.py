"""The warehouse load, the reports and the feed checks, as DataFrame functions."""
