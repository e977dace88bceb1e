"""Business reports over a sales DataFrame, read from Silver or produced by a `Validation`."""
