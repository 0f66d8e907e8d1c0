"""Column -> Column building blocks: parsing, exact rounding and classifiers."""
