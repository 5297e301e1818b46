"""Writers: tab-separated text, compressed text, sequence files and keyed tables."""
