"""Read-only reports over file deliveries and the raw, staged, valid and rejected layers."""
