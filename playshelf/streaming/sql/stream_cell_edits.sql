-- uses: apply_cell_edits
SELECT * EXCLUDE (cells_set) FROM apply_cell_edits WHERE cells_set > 0
