SELECT * EXCLUDE (record_key, raw_payload, doc) FROM (${parsed_events})
