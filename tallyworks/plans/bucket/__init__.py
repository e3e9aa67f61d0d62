"""A versioned bucket: overwriting a key retains its previous versions until they expire."""
