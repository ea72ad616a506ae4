"""Business constants used by the reports. Values match the spelling in the source feeds."""

from datetime import date

# Payment statuses.
CONFIRMED = "confirmado"
PENDING = "pendente"
VOIDED = "anulado"

# The payment method handled by the cash register, and the default account for payments without one.
CASH = "Dinheiro"
DEFAULT_ACCOUNT = "Recebimentos - PagSeguro"

# Charge types.
INTEREST = "Juro"
TUITION = "Mensalidade"

# Attendance statuses, and the keyword that identifies a room as a kitchen.
ABSENT = "Ausente"
EXCUSED = "Justificado"
PRESENT = "Presente"
STANDARD_STATUSES = (ABSENT, EXCUSED, PRESENT)
KITCHEN = "Cozinha"

# Shift labels, and the start hours of the afternoon and evening shifts.
MORNING = "Manha"
AFTERNOON = "Tarde"
EVENING = "Noite"
AFTERNOON_FROM, EVENING_FROM = 12, 18

# An active contract is an enabled enrollment in a long course; both patterns are matched case-insensitively.
ENABLED_STATUS_PATTERN = "^hab"
LONG_COURSE_PATTERN = "gastronomia|cozinheiro|confeitaria.pro"

# Lookback window for recent attendance, measured from the latest lesson.
RECENT_DAYS = 30

# Days before the due date that a reminder is sent, and days after it until a payment counts as late.
REMINDER_DAYS = 10
GRACE_DAYS = 5

# Default date range for payment requests, inclusive at both ends.
PAYMENTS_FROM = date(2000, 4, 1)
PAYMENTS_TO = date(2030, 4, 1)

# Default closing date for point-in-time reports.
CLOSING_DATE = date(2025, 6, 30)
