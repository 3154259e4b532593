SELECT source, row_id, email AS email_key, whatsapp AS phone_key, name_key FROM all_rows
