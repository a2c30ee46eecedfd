SELECT symbol, agg_trade_id, is_buyer_maker, trade_time FROM trades
