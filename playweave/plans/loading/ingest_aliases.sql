SELECT line_no, bad_id, good_id FROM dumped_aliases
