"""Job-market reports and quality checks for the classification and parsing rules."""
