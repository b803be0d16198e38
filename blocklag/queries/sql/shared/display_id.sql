array_to_string(list_reverse(regexp_extract_all(lower(hex(txid)), '..')), '')
