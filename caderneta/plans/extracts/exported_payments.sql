SELECT * EXCLUDE (Curso) FROM ${payments_report}
