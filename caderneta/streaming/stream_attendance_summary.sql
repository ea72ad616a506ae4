SELECT * FROM ${attendance_summary}
