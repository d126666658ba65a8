"""Column functions: keyed repeatable draws and the weekly batch calendar."""
