lower(hex(txid)) AS txid, kind, firstseen, size, extra, priority, fee
