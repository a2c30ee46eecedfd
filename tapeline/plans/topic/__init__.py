"""Topic records: encoding, decoding and audits of framing, keys and offsets."""
