-- Every inventory line as stored.
SELECT file_version, valid_from, line_no, line FROM server_lines
