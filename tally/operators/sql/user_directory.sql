-- All users without the password.
SELECT id, name, email, role, created_at FROM users ORDER BY id
