SELECT taller_entry_id, email, status, seconds_present FROM attendance
