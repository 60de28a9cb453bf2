FROM $assessed_messages
WHERE reason IS NULL
