"""Small statistical models fitted on the stored trades. All are deterministic."""
