"""Blocking rules that determine which patient and death records are compared.

A null in any value that a rule uses fails the rule. Empty strings compare equal, and comparisons
are case-sensitive.
"""

from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalmatch.functions.dates import read_date
from vitalmatch.functions.identifiers import is_placeholder_name, ssn_tail
from vitalmatch.functions.scoring import FIRST_NAME
from vitalmatch.functions.text import null_if_empty
from vitalmatch.operators.clues import SsnEvidence

# First names within this edit distance are left to the two last-four rules.
MAX_FIRST_NAME_EDITS = 2
# Number of leading characters used to compare last name prefixes.
LAST_NAME_PREFIX_LENGTH = 4


@dataclass(frozen=True, eq=False)
class BlockingRule:
    """A rule for generating candidate pairs.

    Attributes:
        name: The rule's name in reports.
        block: Blocking keys, as (patient, death) expressions that must be equal.
        condition: Additional predicate that a pair within a block must satisfy.
        ssn: What the rule guarantees about the two SSNs.
        eligible: Patient-only and death-only predicates implied by the condition, used to
            filter out ineligible records before the shuffle.
    """

    name: str
    block: tuple[tuple[Column, Column], ...]
    condition: Column
    ssn: SsnEvidence
    eligible: tuple[Column | str, Column | str] = ("true", "true")

    @property
    def holds(self) -> Column:
        """Whether a pair satisfies the rule. Never null."""
        key_conditions = (
            patient_key == death_key for patient_key, death_key in self.block
        )
        return F.coalesce(reduce(and_, [*key_conditions, self.condition]), F.lit(False))


def _ssn_key() -> tuple[Column, Column]:
    return F.col("ehr_ssn"), F.col("ssn")


def _ssn_suffix_key() -> tuple[Column, Column]:
    return ssn_tail("ehr_ssn"), ssn_tail("ssn")


def _sex_key() -> tuple[Column, Column]:
    return F.col("ehr_sex"), F.col("sex")


def _last_name_prefix_key() -> tuple[Column, Column]:
    return F.substring("ehr_lname", 1, LAST_NAME_PREFIX_LENGTH), F.substring(
        "lname", 1, LAST_NAME_PREFIX_LENGTH
    )


@cache
def ssn_exact() -> BlockingRule:
    """Block on SSN, requiring clearly different first names and excluding placeholder patients."""
    first_name_differs = FIRST_NAME.distance > MAX_FIRST_NAME_EDITS
    is_identified = ~is_placeholder_name(F.col("ehr_lname"))
    eligible = is_identified & F.isnotnull("ehr_fname"), F.isnotnull("fname")
    return BlockingRule(
        "ssn_exact",
        (_ssn_key(),),
        is_identified & first_name_differs,
        SsnEvidence.SAME,
        eligible,
    )


@cache
def last4_diff_lname() -> BlockingRule:
    """Block on sex and the last four SSN digits, requiring different last name prefixes."""
    patient_prefix, death_prefix = _last_name_prefix_key()
    keys = (_sex_key(), _ssn_suffix_key())
    eligible = (patient_prefix.isNotNull(), death_prefix.isNotNull())
    return BlockingRule(
        "last4_diff_lname",
        keys,
        patient_prefix != death_prefix,
        SsnEvidence.SAME_TAIL,
        eligible,
    )


@cache
def last4_same_lname() -> BlockingRule:
    """Block on sex, the last four SSN digits and the last name prefix."""
    keys = (_sex_key(), _ssn_suffix_key(), _last_name_prefix_key())
    return BlockingRule("last4_same_lname", keys, F.lit(True), SsnEvidence.SAME_TAIL)


def linkage_rules() -> tuple[BlockingRule, BlockingRule, BlockingRule]:
    """Return the three rules used to generate candidates."""
    return ssn_exact(), last4_diff_lname(), last4_same_lname()


@cache
def either_last4() -> BlockingRule:
    """Combine both last-four rules, which together accept any two non-null last names."""
    has_last_names = F.col("ehr_lname").isNotNull() & F.col("lname").isNotNull()
    return BlockingRule(
        "either_last4",
        (_sex_key(), _ssn_suffix_key()),
        has_last_names,
        SsnEvidence.SAME_TAIL,
    )


@cache
def any_linkage_rule() -> BlockingRule:
    """Combine all three rules. Each implies equal SSN suffixes, so one join finds each pair once."""
    patient_sex, death_sex = _sex_key()
    matches_last4 = (patient_sex == death_sex) & either_last4().condition
    eligible = F.isnotnull("ehr_lname"), F.isnotnull("lname") | F.isnotnull("fname")
    return BlockingRule(
        "any",
        (_ssn_suffix_key(),),
        matches_last4 | ssn_exact().holds,
        SsnEvidence.SAME_TAIL,
        eligible,
    )


@cache
def only_ssn_exact() -> BlockingRule:
    """Block on SSN, accepting pairs that satisfy ``ssn_exact`` but neither last-four rule."""
    condition = ~either_last4().holds & ssn_exact().condition
    return BlockingRule("only_ssn_exact", (_ssn_key(),), condition, SsnEvidence.SAME)


@cache
def same_ssn() -> BlockingRule:
    """Block on SSN with no additional condition."""
    return BlockingRule("same_ssn", (_ssn_key(),), F.lit(True), SsnEvidence.SAME)


@cache
def same_name_and_birth() -> BlockingRule:
    """Block on non-empty names and birth date, for records without an SSN to compare."""
    keys = (
        (null_if_empty("ehr_lname"), null_if_empty("lname")),
        (null_if_empty("ehr_fname"), null_if_empty("fname")),
        (F.col("ehr_dob"), read_date("dob")),
    )
    return BlockingRule("same_name_and_birth", keys, F.lit(True), SsnEvidence.MISSING)
