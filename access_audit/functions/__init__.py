"""Column expressions shared by the operators: email cleaning and syntax, UTC calendar parts."""
