"""Generic DataFrame operators that contain no business logic and are robust to key skew."""
