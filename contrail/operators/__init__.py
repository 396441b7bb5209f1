"""Generic DataFrame operators; none of them knows the flight or weather column names."""
