"""Entity resolution for model names and relisted cars."""
