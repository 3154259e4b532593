"""Workshop enrolment, attendance and feedback."""
