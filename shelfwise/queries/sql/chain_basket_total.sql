SELECT * FROM staple_totals
