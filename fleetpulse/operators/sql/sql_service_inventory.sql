-- Services whose display name contains SQL in any case.
SELECT machine_name, service_name, display_name, state, start_mode, start_name, captured_at
FROM service_states
WHERE lower(display_name) LIKE '%sql%'
