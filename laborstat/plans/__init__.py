"""The survey analyses, each a short composition of the operators."""
