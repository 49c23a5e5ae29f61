"""Column expressions that clean and check a typed sign-in email.

The sign-in page cleans an email twice: the browser's email input first
(removing line breaks and stripping ASCII whitespace), then the submit handler
trims it again with the wider Unicode whitespace set. The format check runs on
the first stage only. Letter case is never changed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the email input strips from both ends: tab, LF, FF, CR, space.
FORM_STRIP_CHARS = "\t\n\f\r "

# Characters the handler's trim strips from both ends (ECMAScript whitespace
# and line terminators): U+0009..U+000D, U+0020, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000, U+FEFF.
HANDLER_STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The browser's email syntax: LOCAL@LABEL(.LABEL)* where LABEL is 1 to 63
# letters, digits or hyphens that neither starts nor ends with a hyphen.
# \A and \z anchor the whole string; Java's $ would also match before a
# trailing line separator such as U+2028. The last repetition is possessive
# (*+), so a domain of many thousand labels needs no stack for going back.
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_PATTERN = r"\A[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@" + _LABEL + r"(?:\." + _LABEL + r")*+\z"


def form_value(email: Column) -> Column:
    """The email as the form submits it: NULL read as '', CR and LF removed, ASCII whitespace stripped."""
    no_breaks = F.regexp_replace(F.coalesce(email, F.lit("")), "[\r\n]", "")
    return F.btrim(no_breaks, F.lit(FORM_STRIP_CHARS))


def email_norm(form: Column) -> Column:
    """The handler's trim of the form value: Unicode whitespace stripped from both ends."""
    return F.btrim(form, F.lit(HANDLER_STRIP_CHARS))


def is_valid_email(form: Column) -> Column:
    """True when the form value satisfies the browser's email syntax."""
    return form.rlike(EMAIL_PATTERN)
