"""Column expressions used inside the flows: JSON coercion, ids, ordering."""
