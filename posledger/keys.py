"""Key column lists shared by the operators.

Till rows are identified by ``(cash_id, id)``; ``id`` alone repeats across registers.
Children point to their receipt with ``(cash_id, receipt_header)``. The back office
identifies a receipt by its business key: register number, shift (Z) number and the
receipt number within that shift.
"""

RECEIPT_KEY = ["cash_id", "id"]
CHILD_KEY = ["cash_id", "receipt_header"]
BUSINESS_KEY = ["cash_number", "z_number", "check_number"]

# Payment types that count as paid: cash, card and certificate; bonus points do not.
PAID_TYPES = [0, 1, 4]
# Only items of this type count towards a receipt's total.
COUNTED_ITEM_TYPE = 0
