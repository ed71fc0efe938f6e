-- Raw cost rows the cleaning rejects.
SELECT model, option_code, option_desc, material_cost, overflow, reason FROM cost_checked WHERE reason IS NOT NULL
