"""Column expressions for text cleaning, type conversion, link resolution and parsed page outlines."""
