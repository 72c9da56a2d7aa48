-- uses: defects
SELECT defect, documents, (SELECT count(*) FROM json_orders) AS total_documents
FROM (SELECT count(nullif(COLUMNS(* EXCLUDE (row_id)), false)) FROM defects)
UNPIVOT (documents FOR defect IN (COLUMNS(*)))
