SELECT * FROM ${normalized_enrollments}
