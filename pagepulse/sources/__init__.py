"""Reading the input topics, as tables or streams, with declared schemas."""
