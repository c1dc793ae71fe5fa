-- uses: current_bars
SELECT * FROM current_bars WHERE close_price > 0
