-- uses: room_commands, command_outcomes
SELECT * FROM room_commands JOIN command_outcomes USING (site_id, day, room, v)
