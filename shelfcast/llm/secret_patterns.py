"""Java regular expressions for the secret scanner. Quotes are hex-escaped so the patterns fit in SQL literals."""

_QUOTES = r"\x22\x27`"
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_ASSIGNED_VALUE_PATTERN = rf"(?<=[=:] ?[{_QUOTES}]?)(?!//)[^\s{_QUOTES},;]{{8,}}+"
_LONG_TOKEN_PATTERN = r"[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}+(?:={1,2}+(?![\w+/]))?"

# Matches anything that could be a secret, deliberately favouring recall over precision.
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"

# Published key formats: AWS, GitHub, Slack, Stripe, Google, JSON web tokens and PEM files.
PROVIDER_KEY_PATTERN = (
    r"^(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_\w{36}|xox[abprs]-[\w-]{10}|[rs]k_live_\w{16}|AIza[\w-]{35}"
    r"|eyJ[\w-]++\.eyJ|-----BEGIN )"
)

# Context that may immediately precede a candidate.
ASSIGNMENT_PATTERN = rf"[=:] ?[{_QUOTES}]?$"
CREDENTIAL_NAME_PATTERN = r"(?i)(?:passw(?:or)?d|pwd|secret|token|(?:api|access|private)[_ -]?key|credential|bearer)\w*\W{1,5}$"
DIGEST_NAME_PATTERN = (
    r"(?i)(?:commit|checksum|digest|hash|sha-?\d*|md5|etag|uuid|revision)\W{1,5}$"
)

# Values that are common false positives.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{6}|\*{6}|\$\{|\{\{|<\w+>"
PLAIN_WORDS_PATTERN = r"^[\p{L}_/.:-]++$"
PLAIN_NUMBER_PATTERN = r"^[\d\W]++$"
UUID_PATTERN = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$"

# File paths typical of false positives and true positives, respectively.
LOW_RISK_PATH_PATTERN = (
    r"(?i)test|spec|example|sample|fixture|docs?/|\.md$|\.lock$|\.sum$"
)
CONFIG_PATH_PATTERN = r"(?i)\.env|config|settings|credential|secret|\.(?:ya?ml|ini|toml|properties|pem|key)$"
