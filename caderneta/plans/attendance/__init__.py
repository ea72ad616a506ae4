"""Attendance analyses beyond the published summary: marks, absences, classes, rooms and teachers."""
