-- uses: checked_messages
SELECT message_id, topic, reason, payload FROM checked_messages WHERE reason IS NOT NULL
