"""Reading the corpus and lookup tables, and writing subsets."""
