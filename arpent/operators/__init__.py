"""Generic distributed operators, independent of the property sales domain."""
