"""Models that score a batch of genotypes inside a task, and how they are loaded and saved."""
