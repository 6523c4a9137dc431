-- The order of a user's changes, reversed.
changed_at DESC, change_id DESC
