"""The warehouse's business rules, implemented as pure DataFrame transformations."""
