SELECT * EXCLUDE (sent_at) FROM {{clean_messages}}
