"""Where data comes from and goes to: storage zones and scratch, delimited text, landed lines, JDBC."""
