"""Domain jobs: viewing, retail and restaurant."""
