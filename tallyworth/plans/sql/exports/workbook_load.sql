SELECT * FROM ${judged_lines} SEMI JOIN ${latest_export} USING (export_id)
