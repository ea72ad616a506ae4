SELECT * FROM ${normalized_attendance}
