-- Written order lines read back: exactly the input rows.
SELECT * FROM purchase_order_lines
