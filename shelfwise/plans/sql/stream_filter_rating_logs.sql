SELECT log_offset, 'logProcessor' AS msg_key, payload AS msg_value FROM log_payloads WHERE payload <> ''
