SELECT DISTINCT * EXCLUDE (arrived_at) FROM staged_registrations
