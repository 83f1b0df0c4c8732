"""Pure DataFrame transformations over captured fleet telemetry, one module per domain."""
