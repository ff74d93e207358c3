SELECT * EXCLUDE (source) FROM {{typed_export}}
