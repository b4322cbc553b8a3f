SELECT line_id, feed, file_name, line_no, reason FROM checked_lines WHERE reason IS NOT NULL
