"""Column expressions shared by the operators: time parsing, calendar, KPIs."""
