SELECT id, email, full_name, country, created_at, updated_at, _version, is_deleted
FROM accepted_messages
WHERE source_table = 'customers'
