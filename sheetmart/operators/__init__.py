"""Generic DataFrame operators: cleaning, keys and ids, integrity checks, profiles."""
