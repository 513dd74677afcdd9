-- Every order of every invoice in the subscription reports, and whether it has all required keys.
SELECT r.*, i.value AS invoice_doc, o.value AS order_doc,
       coalesce(list_has_all(json_keys(o.value),
                             ['id', 'status', 'created_at', 'processed_at', 'amount', 'retry_attempt']), false)
           AS is_complete
FROM report_documents r, json_each(doc -> '$.invoices') i, json_each(i.value -> '$.orders') o
WHERE report_type = 'subscription'
  AND json_type(doc -> '$.invoices') = 'OBJECT' AND json_type(i.value -> '$.orders') = 'OBJECT'
