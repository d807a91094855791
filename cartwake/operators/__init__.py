"""Generic DataFrame transforms, independent of any source or sink."""
