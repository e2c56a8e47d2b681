"""Column expressions for paths, numbers, random draws and logits."""
