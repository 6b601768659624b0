"""Per-corridor demand diagnostics to guide model selection."""
