"""Data quality: pass/fail checks for loads, and reports for diagnosing failures."""
